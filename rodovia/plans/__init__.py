"""The jobs and queries; each public query takes a SparkSession and a folder of source tables."""
