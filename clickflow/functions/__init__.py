"""Column expressions shared by the operators: calendar keys, rates, ordered lists."""
