"""Jobs of the airport traffic model, composed from the generic operators."""
