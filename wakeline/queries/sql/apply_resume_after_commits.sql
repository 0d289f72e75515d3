FROM ({resumed_players})
