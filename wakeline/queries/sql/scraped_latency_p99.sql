FROM ({scraped_p99})
