"""Dashboard queries and reports over the warehouse tables."""
