"""Credit-default modelling on Spark, from monthly card statements to an evaluated ensemble."""

__version__ = "0.1.0"
