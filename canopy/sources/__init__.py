"""Reading and writing the tables hierarchy jobs work on."""
