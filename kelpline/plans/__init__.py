"""Jobs that compose operators over a data folder: stored views, reports and exports."""
