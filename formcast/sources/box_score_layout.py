"""Metric columns of the typed team statistics table, in schema order."""

BOX_SCORE_METRICS = tuple("""
    plays yards turnovers long_kick first_downs drives possession_minutes yards_per_play success_pct
    home_zone_plays

    pass_attempts pass_completions pass_yards pass_tds pass_interceptions pass_air_yards
    pass_yards_after_catch pass_first_downs pass_long pass_drops pass_20_plus pass_two_pointers
    pass_value pass_completion_pct

    sacks_taken sack_yards_lost sack_fumbles sack_fumbles_lost

    rush_attempts rush_yards rush_tds rush_first_downs rush_long rush_10_plus rush_stuffed
    rush_fumbles rush_fumbles_lost rush_two_pointers rush_value

    third_down_tries third_down_made fourth_down_tries fourth_down_made red_zone_trips red_zone_tds
    three_and_outs tds_per_turnover

    def_tackles_solo def_tackle_assists def_tackles_for_loss def_loss_yards def_missed_tackles
    def_sacks def_sack_yards def_passer_hits def_pressures def_interceptions def_interception_yards
    def_passes_defended def_fumbles_forced def_tds def_safeties

    recoveries_own recoveries_opp recovery_yards penalties penalty_yards timeouts

    punts punt_yards punts_inside_20 punt_returns punt_return_yards kickoffs kickoff_touchbacks
    kickoff_returns kickoff_return_yards

    fg_tries fg_made fg_missed fg_blocked fg_pct fg_made_0_29 fg_made_30_39 fg_made_40_49
    fg_made_50_up fg_missed_0_39 fg_missed_40_up fg_made_yards pat_tries pat_made pat_missed
    pat_blocked drop_kicks
    """.split())
