"""Table jobs: bronze landing, silver cleaning, gold joins, reports and the layer refresh."""
