"""Table and message sources, and the lake sinks."""
