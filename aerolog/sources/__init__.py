"""Reading and writing the topic, the cell table and the side tables."""
