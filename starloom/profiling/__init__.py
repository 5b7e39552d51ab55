"""Jobs that profile an extract before modelling: columns, grain, skew and aliases."""
