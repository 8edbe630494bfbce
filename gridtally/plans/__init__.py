"""Stage plans and jobs: compositions of operators over the raw tables."""
