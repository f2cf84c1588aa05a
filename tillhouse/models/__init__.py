"""Small statistical models, fitted by Spark aggregations over whole tables."""
