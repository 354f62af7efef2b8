"""Fixed sizes and defaults of the defect-segmentation data model."""

# Full raster of one strip image: rows (y) by columns (x).
HEIGHT = 256
WIDTH = 1600
N_PIXELS = HEIGHT * WIDTH  # 409,600 flat positions, 1-based, column-major

# Defect classes are 1..4 in label keys and 0..3 (class - 1) in model outputs.
CLASSES = (1, 2, 3, 4)
CLASS_INDICES = (0, 1, 2, 3)

# Fallback class parameters used when a parameter table lacks a class:
# segmentation threshold 0.5 with minimum component sizes 600, 600, 1000, 2000
# for class_idx 0..3, and classification threshold 0.5 for every class.
DEFAULT_SEG_THRESHOLD = 0.5
DEFAULT_MIN_SIZES = (600, 600, 1000, 2000)
DEFAULT_CLS_THRESHOLD = 0.5

# Validation split: fraction of defective train images and the seed of the ordering.
SPLIT_FRACTION = 0.1
SPLIT_SEED = 42

# Smoothing term of the Dice coefficient, as in the training loss.
DICE_SMOOTH = 1.0

# Per-channel (red, green, blue) mean and standard deviation of the
# ImageNet-pretrained encoder weights, applied to bytes scaled to 0..1.
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)

# Length of one encoder cell's activation vector and of the pooled vector.
N_FEATURES = 32
N_POOLED = 2 * N_FEATURES

# Submission CSV header.
SUBMISSION_COLUMNS = ("ImageId_ClassId", "EncodedPixels")
