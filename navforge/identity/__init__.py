"""Entity resolution for funds and companies."""
