"""The star schema: the fact table, its ten dimensions and the load that refreshes them."""
