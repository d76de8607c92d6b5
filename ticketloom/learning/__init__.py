"""Models trained on ticket data: forecasting, prediction, segmentation and match scoring."""
