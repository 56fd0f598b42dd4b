"""Online transaction cleaning, with an audit trail and before-and-after data quality scores."""
