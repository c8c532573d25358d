"""Jobs: each ``run_*`` function reads the input tables of one folder and
returns the result DataFrame, writing its durable outputs on the way."""
