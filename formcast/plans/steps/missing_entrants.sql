-- uses: validate_brackets
SELECT bracket_id, unnest(missing_teams) AS team FROM validate_brackets
