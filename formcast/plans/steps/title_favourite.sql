-- uses: bracket_picks
SELECT bracket_id, pick, win_pct FROM bracket_picks WHERE stage = 'title'
