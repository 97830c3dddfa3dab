"""Jobs: each reads the input tables it needs from a folder and runs one report or operator."""
