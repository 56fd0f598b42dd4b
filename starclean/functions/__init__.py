"""Native column expressions (no UDFs) for cleaning text, numbers, money, dates and labels."""
