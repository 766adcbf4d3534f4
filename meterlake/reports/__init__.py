"""Business reports on revenue, demand, fares and vendors."""
