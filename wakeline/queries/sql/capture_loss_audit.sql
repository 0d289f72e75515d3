FROM ({misdelivered})
