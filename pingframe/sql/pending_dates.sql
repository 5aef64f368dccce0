SELECT pending_date FROM pending
