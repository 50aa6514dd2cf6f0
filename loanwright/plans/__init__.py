"""Plans: composite jobs, the stage store they write to, and the named job catalog."""
