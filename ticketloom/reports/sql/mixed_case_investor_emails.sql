SELECT investor_id, email, email.lower() AS corrected FROM investors WHERE corrected != email
