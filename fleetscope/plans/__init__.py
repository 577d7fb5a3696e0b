"""Plans: whole jobs over a landing folder, each a function of ``(spark, root)``."""
