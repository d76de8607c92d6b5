"""The support model: staged sources, requester resolution and the marts built on them."""
