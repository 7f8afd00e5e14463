"""Reading sample tables in source order, and writing predictions."""
