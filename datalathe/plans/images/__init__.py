"""Image jobs: validation, augmentation, classification and denoising."""
