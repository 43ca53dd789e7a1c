"""Market analytics built on the cleaned bars and the two marts."""
