"""Statistical models of fares, passengers, volumes and vendors."""
