"""Reading the input feeds with explicit schemas, and writing tables and exports."""
