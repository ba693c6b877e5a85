SELECT constructor, wins FROM team_ranking
