"""Reading landed files and project tables; writing warehouse tables."""
