"""Column expressions: text cleaning, ASCII folding, date parsing and calendar attributes."""
