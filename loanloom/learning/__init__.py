"""Credit models fitted on warehouse data using Spark ML or plain aggregations."""
