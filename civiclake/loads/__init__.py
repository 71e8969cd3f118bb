"""Jobs that validate source rows and delivered files and store them in a warehouse."""
