"""End-to-end replenishment jobs built from the operators."""
