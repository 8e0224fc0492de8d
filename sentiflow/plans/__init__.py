"""End-to-end jobs.  Each job takes a SparkSession and the folder holding the input
tables, reads whole tables and returns a DataFrame; parameters have documented defaults."""
