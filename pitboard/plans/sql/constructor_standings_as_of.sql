SELECT * FROM team_snapshots
