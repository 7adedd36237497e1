"""Sources and sinks: meter messages, bulk CSV files, readings and rollup tables."""
