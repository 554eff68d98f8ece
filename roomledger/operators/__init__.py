"""DataFrame-to-DataFrame operators: typing, lists, current state, reports, histories, sketches, models."""
