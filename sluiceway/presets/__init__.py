"""Predefined data contracts. The operators and jobs themselves are domain-agnostic."""
