"""Statistical models fitted on the bars and on the rolling feature table."""
