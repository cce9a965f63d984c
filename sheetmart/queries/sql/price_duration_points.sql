SELECT price_pkr, session_duration_min FROM master
