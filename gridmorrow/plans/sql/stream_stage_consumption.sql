SELECT * FROM stage_consumption
