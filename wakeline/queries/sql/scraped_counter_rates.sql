FROM ({counter_rates})
