SELECT raw_profession, profession = 'POLICE OFFICER' AS is_officer, row_count FROM folded_professions
