FROM ({current_players})
