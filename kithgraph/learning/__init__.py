"""Machine learning on the friendship graph, with features built in Spark and models fit by MLlib."""
