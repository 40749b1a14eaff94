"""DataFrame-to-DataFrame building blocks of the pipeline's stages."""
