"""Jobs over a feed folder: batch reports, lake tables (bronze, silver, gold) and serving-table maintenance."""
