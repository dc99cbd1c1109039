"""Native Spark column expressions for parsing and normalizing values, plus the HTML parser."""
