"""DataFrame operators: text measures, windowed aggregation, ranking,
sketches, clustering and the sentiment model."""
