"""DataFrame-to-DataFrame building blocks: manifests, files, scores, metrics, sampling, images, heads."""
