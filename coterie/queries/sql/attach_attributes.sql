SELECT * FROM team_accounts
