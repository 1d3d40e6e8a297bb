"""Dashboard chart datasets and the job that refreshes them."""
