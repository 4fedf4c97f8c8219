"""The jobs and reports of the customer and sales domains, each a function of (spark, source_dir)."""
