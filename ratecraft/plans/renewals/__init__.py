"""Price sensitivity, pricing and compliance of renewal offers."""
