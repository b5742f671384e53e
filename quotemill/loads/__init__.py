"""Load steps for the star schema: staging, dimension loads and fact upserts."""
