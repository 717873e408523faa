"""Marketing campaign analytics on PySpark: from delivered files to reports, a star schema and models."""
