"""Load plans: the jobs that build, extend, repair and export the star schema."""
