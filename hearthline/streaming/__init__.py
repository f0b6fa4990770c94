"""Streaming jobs that update warehouse tables. Results are independent of arrival order, batch size and restarts."""
