"""Generation, offer and spot price analyses beyond the standard reports."""
