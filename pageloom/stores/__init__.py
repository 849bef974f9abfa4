"""Tables that persist across runs, and the logic for updating them."""
